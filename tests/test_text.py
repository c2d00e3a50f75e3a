import regex

from cinder.plans import text


def _py_words(line):
    # independent tokenizer: Unicode lower-casing, split on non (letter|number|_)
    return [w for w in regex.split(r"[^\p{L}\p{N}_]+", line.lower()) if w]


def test_word_frequencies_match_python(spark, sf_small):
    lines = spark.read.parquet(f"{sf_small}/book_lines.parquet").toPandas()
    want = {}
    for line in lines["line"]:
        for w in _py_words(line):
            want[w] = want.get(w, 0) + 1
    got = text.word_frequencies(spark, sf_small).toPandas()
    assert dict(zip(got["word"], got["n"])) == want
    assert got["n"].is_monotonic_increasing
    assert got["n"].sum() == sum(want.values())


def test_book_tokens_match_python(spark, sf_small):
    lines = spark.read.parquet(f"{sf_small}/book_lines.parquet").toPandas()
    want = sorted((b, l, i + 1, w) for b, l, line in lines[["book_id", "line_no", "line"]].itertuples(index=False)
                  for i, w in enumerate(_py_words(line)))
    got = sorted(tuple(r) for r in text.book_tokens(spark, sf_small).collect())
    assert got == want


def test_word_frequencies_ascii(spark, sf_small):
    got = text.word_frequencies_ascii(spark, sf_small).toPandas()
    assert got["word"].map(lambda w: w.isascii() and len(w) > 0).all()
    assert got["n"].is_monotonic_increasing


def test_final_sigma_and_marks(spark):
    df = spark.createDataFrame([("ΟΔΟΣ It's café, CAFÉ a_b! x²",)], "line string")
    got = dict((r.word, r.n) for r in text.word_counts(df).collect())
    assert got["οδος"] == 1 and "οδοσ" not in got
    assert got["x²"] == 1
    assert got["café"] == 2 and got["it"] == 1 and got["s"] == 1 and got["a_b"] == 1


def test_post_topics(compare):
    compare(text.post_topic_matches, text.POST_TOPIC_MATCHES_SQL)


def test_hashtags(compare):
    compare(text.hashtag_counts_by_topic, text.HASHTAG_COUNTS_BY_TOPIC_SQL, ordered=True)
    compare(text.first_hashtag_per_post, text.FIRST_HASHTAG_PER_POST_SQL)


def test_hashtag_small_case(spark):
    df = spark.createDataFrame(
        [(1, "tea #Hot #cup"), (2, "TEA #hot"), (3, "tea #Hot"), (4, "tea"), (5, "milk #Hot"),
         (6, "steam # x"), (7, None)], "post_id long, text string")
    got = sorted(tuple(r) for r in text.hashtag_counts(df, ["tea"]).collect())
    assert got == [("tea", "#Hot", 2), ("tea", "#hot", 1)]


def test_escape(compare, spark):
    got = compare(text.escape_post_text, text.ESCAPE_POST_TEXT_SQL)
    assert got["escaped"].map(str.isascii).all()
    df = spark.createDataFrame([(1, "caf\u00e9 \U0001F600\u2028x"), (2, "plain")], "post_id long, text string")
    from cinder.functions.text import escape_non_ascii
    from pyspark.sql import functions as F
    out = dict(df.select("post_id", escape_non_ascii(F.col("text")).alias("e")).collect())
    assert out == {1: "caf&#233; &#128512;&#8232;x", 2: "plain"}
