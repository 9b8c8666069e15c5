from pyspark.sql import functions as F

from offer_lake.functions.text import clean, fold_text, folded, slug, slug_text, words


def test_slug_cases():
    assert slug_text("data engineer") == "data_engineer"
    assert slug_text("DATA ENGINEER") == "data_engineer"
    assert slug_text("data   engineer  ") == "data_engineer"
    assert slug_text("Data Engineer!") == "data_engineer"
    assert slug_text("data-engineer") == "data-engineer"
    assert slug_text("développeur") == "developpeur"
    assert slug_text("data & ml") == "data__ml"
    assert slug_text("C++") == slug_text("C#") == "c"
    assert slug_text("!!!") == ""
    assert slug_text("data engineer") == "data_engineer"
    assert slug_text(None) is None


def test_slug_column_matches_python(spark):
    values = ["Ingénieur  Data", " C++ ", "données IA", "!!!", None]
    df = spark.createDataFrame([(v,) for v in values], "q string")
    got = [r.s for r in df.select(slug("q").alias("s")).collect()]
    assert got == [slug_text(v) for v in values]


def test_fold_and_words(spark):
    assert fold_text("Ingénieur DONNÉES") == "ingenieur donnees"
    df = spark.createDataFrame([("Ingénieur/Data-Engineer  (H/F)",), ("",), (None,)], "t string")
    got = [r.w for r in df.select(words(folded("t")).alias("w")).collect()]
    assert got == [["ingenieur", "data", "engineer", "h", "f"], [], None]


def test_clean_trims_unicode_blanks(spark):
    df = spark.createDataFrame([("  a b \t",), ("  \n",), (None,)], "t string")
    assert [r.c for r in df.select(clean(F.col("t")).alias("c")).collect()] == ["a b", None, None]


def test_word_rows_equal_folding_whole_text(spark):
    from offer_lake.functions.text import word_rows

    texts = [
        "Développeur  ﬁnance ℃ 2² data-engineer/ML",
        "Ingénieur (H/F) — Paris 75 ; a+b ™ ½",
        "ÉCOLE\tnaïve\ncafé… İstanbul",
        "",
        None,
    ]
    df = spark.createDataFrame(list(enumerate(texts)), "id int, t string")
    got = {(r.id, r.token) for r in word_rows(df, "id", "t").collect()}
    whole = df.select("id", F.explode(words(folded("t"))).alias("token")).distinct()
    assert got == {(r.id, r.token) for r in whole.collect()}
