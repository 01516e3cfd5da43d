"""reelake: a Spark lake and star schema comparing two providers' film catalogs and ratings.

Raw catalog CSV lines, block-structured rating text and review TSV files are parsed into
bronze tables, conformed into a silver catalog and silver ratings, loaded into a star schema
(product and time dimensions plus a rating fact), and analysed with DataFrame functions that
work the same over the lake and over the star.
"""

__all__ = ["functions", "operators", "plans", "sources", "streaming"]
