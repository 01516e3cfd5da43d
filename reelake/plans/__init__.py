"""Job plans: the lake (bronze and silver), the star schema loads, questions and reports."""
