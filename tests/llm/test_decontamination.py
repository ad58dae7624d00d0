import random
import re

from made_texts import ODD_TEXTS, sentences

from wayline.llm.decontamination import contaminated, template_token

# A question made up for the test, then asked again with other names and numbers.
QUESTION = "On market day the farmer Tom sold 12 crates of pears for 3 dollars each while the baker Ann bought 12 crates. How much did the baker pay the farmer in all?"
ASKED_AGAIN = QUESTION.replace("Tom", "Raj").replace("12", "45").replace("3 dollars", "7 euros").replace("Ann", "Eva")
# On the same template, but the numbers of crates contradict each other.
INCONSISTENT = ASKED_AGAIN.replace("bought 45", "bought 46")


def found(spark, texts, items):
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame(list(enumerate(items)), "item_id long, text string")
    return {(r["doc_id"], r["item_id"]): r["share"] for r in contaminated(documents, benchmark).collect()}


def test_finds_questions_asked_with_other_values(spark):
    around = sentences(10, 1)
    texts = [" ".join([*around, q, *around]) for q in (QUESTION, ASKED_AGAIN, " ".join(QUESTION.split(" ")[:12]), "")]
    got = found(spark, texts, [QUESTION, sentences(1, 9)[0] * 3])
    assert set(got) == {(0, 0), (1, 0)}


def test_a_quantity_must_keep_its_value(spark):
    two = "The shop of Bob holds 12 crates of red apples and 12 boxes of old toys, and Bob sells 5 crates to Ann on day 9. How many crates are left in the shop?"
    again = two.replace("12 crates", "45 crates").replace("12 boxes", "17 boxes").replace("Bob", "Ira").replace("day 9", "day 4")
    mistyped = two.replace("12 boxes", "13 boxes")
    contradicting = again.replace("Ira sells", "Leo sells")
    got = found(spark, [ASKED_AGAIN, INCONSISTENT, QUESTION.replace("bought 12", "bought 13"), two, again, mistyped, contradicting], [QUESTION, two])
    assert set(got) == {(0, 0), (2, 0), (3, 1), (4, 1), (5, 1)}


def made_up_question(draw):
    """A question over a random template, as a function of its values, and values for it."""
    words = [w.lower().strip(".") for s in sentences(4, draw.random()) for w in s.split(" ")]
    kinds = [draw.choice("nnN") if i % 6 == 3 else None for i in range(len(words))]

    def ask(values):
        pick = {k: values.choice(["Ada", "Ben", "Cleo", "Dan", "Eve", "Finn", "Gus", "Hana"]) if k == "N" else None for k in kinds}
        return " ".join(w if k is None else pick["N"] if k == "N" else str(values.randint(2, 9999)) for w, k in zip(words, kinds, strict=True)) + "?"

    return ask


def test_nearly_all_questions_asked_again_are_found_and_no_others(spark):
    """As a comparison of all templates finds them; 200 questions made up for the test, asked again with other values."""
    draw = random.Random(11)
    questions = [made_up_question(draw) for _ in range(200)]
    items = [ask(random.Random(k)) for k, ask in enumerate(questions)]
    texts = [" ".join([*sentences(3, 2 * k), ask(random.Random(1000 + k)), *sentences(3, 2 * k + 1)]) for k, ask in enumerate(questions)]
    got = set(found(spark, [*texts, *(" ".join(sentences(9, 3000 + k)) for k in range(100))], items))

    def template(text):
        return " ".join(template_token(t)[0] for t in re.findall(r"\d+|[^\W\d_]+", text))

    wanted = {(i, k) for i, text in enumerate(texts) for k, item in enumerate(items) if template(item) in template(text)}
    assert len(wanted) >= 200
    assert got <= wanted and len(got) >= 0.9 * len(wanted)


def test_every_text_of_an_item_is_looked_for(spark):
    texts = [QUESTION, " ".join(sentences(4, 1)), " ".join(sentences(4, 2))]
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    benchmark = spark.createDataFrame([(7, t) for t in [*texts, QUESTION]], "item_id long, text string")
    assert sorted(tuple(r) for r in contaminated(documents, benchmark).collect()) == [(i, 7, 1.0) for i in range(3)]


def test_odd_rows_match_nothing(spark):
    assert found(spark, ODD_TEXTS, ["short one", None, "", "1 2 3 4 5 6 7 8"]) == {}
    assert found(spark, [], [QUESTION]) == found(spark, [QUESTION], []) == {}


def test_template_tokens():
    assert [template_token(t)[0] for t in ("1,200", "km", "Tom", ". Tom", "NATO", "pears")] == ["<number>", "<unit>", "<name>", "tom", "nato", "pears"]
