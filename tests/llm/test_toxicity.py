from reelake.llm import toxicity as X
from reelake.llm.common import read_table
from tests.llm.builders import no_documents, odd_documents


def test_held_out_labels(spark, data_root):
    folder = f"{data_root}/sf0.1"
    labels = read_table(spark, folder, "labels").select("doc_id", "toxic")
    rows = X.document_toxicity(spark, folder).join(labels, "doc_id").where("held_out").collect()
    toxic, clean = [r for r in rows if r.toxic == 1], [r for r in rows if r.toxic == 0]
    assert sum(r.predicted for r in toxic) >= 0.85 * len(toxic)
    assert sum(r.predicted for r in clean) <= 0.02 * len(clean)


def test_context_changes_the_weight_of_an_insult():
    # The sentences are made up for the test.
    model = X.ToxicityModel({b"idio*": 4.0})
    weight = lambda text: sum(w for _, w in model.clauses(text))
    plain = weight(b"This idiot. Next one.")
    assert plain == 4.0
    assert weight(b"You idiot.") > plain > weight(b"He wrote idiot.") > 0
    assert weight(b"She is not an idiot.") < plain
    assert weight(b"Kill you idiot.") > weight(b"You idiot.")
    assert weight(b"A fine day.") == 0
    assert [c for c, _ in model.clauses(b"Good day. Some IDIOTS here! Bye.")] == [b"some idiots here"]


def test_a_threat_needs_no_insult():
    # The sentences are made up for the test.
    toxic = [f"word{i} badword text{i}" for i in range(40)]
    clean = [f"word{i} fine text{i * 5}" for i in range(200)]
    model = X.train_toxicity_model([(t, 1) for t in toxic] + [(t, 0) for t in clean])
    score = lambda text: model.score(model.clauses(text.encode()))
    assert min(map(score, ["I will kill you.", "Ich werde dich töten.", "Je vais te tuer.", "Te voy a matar."])) >= 0.5
    assert score("I will not kill you.") < score("I will kill you.") > score("He said I will kill you.")
    assert score("They kill time.") == score("You beat the record.") == score("A fine day.") < 0.5
    assert X.threat_weight({}, toxic, [f"{t} and beat them" for t in clean]) == 0


def test_lexicon_ignores_copies():
    toxic = [f"word{i} other{i * 7} badword text{i}" for i in range(40)] + ["copied strange sentence here"] * 40
    clean = [f"word{i} other{i * 3} fine text{i * 5}" for i in range(200)]
    lexicon = X.learn_lexicon(toxic, clean)
    assert lexicon and all(term.startswith(b"badw") for term in lexicon)


def test_odd_rows(spark):
    rows = X.score_toxicity(odd_documents(spark), X.train_toxicity_model([])).collect()
    assert len(rows) == 15 and all(0 <= r.toxicity.score < 0.5 for r in rows)
    assert X.score_toxicity(no_documents(spark), X.ToxicityModel({})).count() == 0
