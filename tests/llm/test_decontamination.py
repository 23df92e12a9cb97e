"""Benchmark questions in documents; all questions here are made up for the test."""

from vitrine.llm.decontamination import drop_leaked, find_leaks

QUESTION = "A farmer named Miller sells 12 baskets of ripe red apples for 30 dollars each, how much does Miller earn after he gives 12 baskets away?"
CHANGED = QUESTION.replace("Miller", "Van Dyke").replace("12", "1,500").replace("30", "7.5").replace("dollars", "euros")
BROKEN = QUESTION.replace("Miller earn", "Jones earn").replace("Miller sells", "Smith sells")
FILLER = "quiet rivers carry small boats past the old mill while nobody looks at the clouds above "


def test_same_and_reparameterised_questions_are_found(spark):
    benchmark = spark.createDataFrame(
        [(1, QUESTION, "x"), (2, "Too short", None), (3, None, None), (4, "which of these seven words stands last", None), (1, QUESTION, "x")],
        "item_id long, text string, doc_id string",
    )
    rows = [
        (10, FILLER + QUESTION + FILLER), (11, FILLER * 3 + CHANGED), (12, FILLER * 5), (13, None), (14, ""),
        (15, FILLER.upper()), (16, "So: which of these seven words stands last?"), (17, FILLER * 20_000 + QUESTION), (17, "x"), (None, QUESTION),
    ]
    documents = spark.createDataFrame(rows, "doc_id long, text string")
    found = {(r.doc_id, r.item_id) for r in find_leaks(documents, benchmark).collect()}
    assert {(10, 1), (11, 1), (16, 4), (17, 1), (None, 1)} <= found
    assert not {12, 13, 14} & {d for d, _ in found}
    kept = drop_leaked(documents, benchmark)
    assert kept.columns == documents.columns
    assert [r.doc_id for r in kept.orderBy("doc_id").collect()] == [12, 13, 14, 15, 17]  # 17 is repeated; one row is clean
    assert find_leaks(documents, benchmark.limit(0)).count() == 0
    assert find_leaks(documents.limit(0), benchmark).count() == 0


def test_slots_must_agree(spark):
    """One value of the item that stands for two values of the document breaks the match there."""
    item = "then 5 men and 8 women met while 5 dogs slept under one tree"
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    texts = [(1, item.replace("5", "90").replace("8", "4")), (2, "then 6 men and 8 women met while 7 dogs slept under one tree")]
    found = find_leaks(spark.createDataFrame(texts, "doc_id long, text string"), benchmark).collect()
    windows = {r.doc_id: r.n_windows for r in found}
    assert windows[1] > windows.get(2, 0)


def leaks(spark, item, *texts):
    """Numbers of the texts that hold the item."""
    benchmark = spark.createDataFrame([(1, item)], "item_id long, text string")
    documents = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    return {r.doc_id for r in find_leaks(documents, benchmark).collect()}


def test_copies_of_short_items_and_of_items_full_of_numbers_are_found(spark):
    item = "What is 12 + 7 * 3 - 4?"
    assert leaks(spark, item, FILLER + ". " + item, FILLER + item, item.replace("12", "13"), FILLER) == {0, 1}
    assert leaks(spark, "Name three primes", FILLER + "name three primes", "Name four primes") == {0}


def test_first_words_of_sentences_match_as_words_and_as_names(spark):
    item = "Anna buys 3 books at 12 dollars each"
    assert leaks(spark, item, "Ben buys 4 books at 15 dollars each", "so Ben buys 4 books at 15 dollars each", "Ben sells 4 books at 15 dollars each") == {0, 1}
    item = "What is the capital of France"
    assert leaks(spark, item, "they asked " + item, "they asked what is the capital of Spain", "they asked who is the king of France") == {0, 1}
    item = "when Anna has 3 books, how many are left"
    assert leaks(spark, item, "Ben has 4 books. How many are left", "when Ben has 4 books. How many are left") == {1}
