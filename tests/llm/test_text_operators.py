"""Text operators against plain versions; all texts are made up for the tests."""

import collections
import os
import tracemalloc
import re
import zlib

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F
from tokenizers import Tokenizer, models

from offer_lake.llm.bpe_lexicon import encode_and_decode, ship_lexicon
from offer_lake.llm.language_id import fit_languages, identify_language
from offer_lake.llm.line_dedup import remove_repeated_lines
from offer_lake.llm.positive_unlabelled import fit_positive_unlabelled, score_quality
from offer_lake.llm.quality_rules import fit_quality, quality_rules
from offer_lake.llm.simhash import BLOCK_SIZE, linked_in_shard, simhash_groups
from offer_lake.llm.source_mixing import BLOCK_WORDS, fill_targets, mix_sources, shard_blocks
from offer_lake.llm.texts import kept_in_worker
from offer_lake.llm.token_counts import UnigramCounter, count_tokens, load_model, load_pieces
from offer_lake.llm.token_files import read_token_files, write_token_files
from offer_lake.llm.vector_dedup import audit_recall, near_duplicate_vectors
from offer_lake.llm.word_bpe import WordBpe, default_tokenizer

WORD = re.compile(r"[^\x20\x09-\x0D]+")
DDL = "doc_id long, text string, lang string, source string, n_chars long, extra string"
PASSAGE = " ".join(f"shared{i}" for i in range(30))
TEXTS = [
    "The cat sat on the mat, and the dog's bone was gone!!", None, "", " \n\t ", "Ünïcode ΑΣ 日本語 <|endoftext|> x\xa0y",
    "one two three four five one two three four five", f"first line\n{PASSAGE}\nlast", f"other\n\n{PASSAGE}\nend of it",
    "word " * 3000, "The cat sat on the mat, and the dog's bone was gone!!", "a\nb\na\nb # $ %",
]


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "en", None if i % 4 == 0 else f"s{i % 3}", 0, "kept") for i, t in enumerate(TEXTS)]
    return spark.createDataFrame([*rows, (3, TEXTS[3], "en", "s0", 0, "repeat"), (None, "no id here", None, None, None, None)], DDL)


def test_unigram_counts_follow_the_library():
    pieces = [("<unk>", 0.0), ("▁", -2.0), ("a", -1.0), ("b", -1.0), ("ab", -2.0), ("▁a", -3.0), ("ba", -2.0), ("aba", -3.0)]
    counter, library = UnigramCounter(pieces), Tokenizer(models.Unigram(pieces, 0, False))
    for word in ["▁ab", "▁abab", "▁xya", "▁", "xx", "▁abaxxba", "abba"]:
        assert counter.count(word) == len(library.encode(word).ids), word


def test_reserved_pieces_are_no_text():
    pieces = [("<s>", -1.0), ("<", -2.0), ("s", -2.0), (">", -2.0)]
    assert UnigramCounter(pieces, {"<s>"}).count("<s>") == 3 and UnigramCounter(pieces).count("<s>") == 1


def test_bpe_ids_and_text_equal_the_library(docs):
    library = Tokenizer.from_file(default_tokenizer())
    for row in encode_and_decode(docs, ship_lexicon(docs, count=5)).where("doc_id is not null").collect():
        ids = library.encode(TEXTS[row.doc_id] or "", add_special_tokens=False).ids
        assert row.token_ids == ids
        assert row.decoded == library.decode(ids, skip_special_tokens=False)


def test_token_files_give_every_document_back_in_order(docs, tmp_root):
    library = Tokenizer.from_file(default_tokenizer())
    rows = read_token_files(write_token_files(docs, tmp_root, 2), tmp_root).collect()
    assert len(rows) == len(TEXTS) + 2
    at = 0
    for row in sorted(rows, key=lambda r: r.start):
        text = "no id here" if row.doc_id is None else TEXTS[row.doc_id] or ""
        ids = np.array(library.encode(text, add_special_tokens=False).ids + [2], "<u4")
        assert (row.start, row.n_tokens, row.ids_crc32) == (at, len(ids), zlib.crc32(ids.tobytes()))
        at += len(ids)


def test_quality_counts_equal_a_plain_version(spark, docs):
    labels = spark.createDataFrame([], "doc_id long, quality int")
    for row in quality_rules(docs, fit_quality(docs, labels)).where("doc_id is not null").collect():
        text = TEXTS[row.doc_id] or ""
        words = WORD.findall(text)
        windows = collections.Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
        again = {i + k for i in range(len(words) - 4) if windows[tuple(words[i:i + 5])] > 1 for k in range(5)}
        lines = [line for line in text.split("\n") if WORD.search(line)]
        assert (row.n_words, row.word_chars, row.n_repeat_words) == (len(words), sum(map(len, words)), len(again))
        assert (row.n_symbols, row.n_dup_lines) == (len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)))
        assert row.kept == (len(words) >= 10 and 100 * len(again) <= 20 * len(words))


def test_simhash_groups_equal_brute_force(docs):
    rows = simhash_groups(docs).where("doc_id is not null").collect()
    prints = {}
    for doc_id, text in enumerate(TEXTS):
        words = WORD.findall((text or "").replace("T", "t"))
        shingles = [" ".join(words[i:i + 4]) for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        prints[doc_id] = sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))
    for row in rows:
        if TEXTS[row.doc_id] is None or row.doc_id != 4:  # text 4 has capitals beyond T
            assert row.fingerprint % (1 << 64) == prints[row.doc_id]
    group = {row.doc_id: row.component_id for row in rows}
    assert group[9] == 0 and group[2] == group[3] == 1


def test_shard_search_links_a_large_group_completely():
    draw = np.random.default_rng(3)
    near = [0x0123456789ABCDEF ^ (1 << a) ^ (1 << b) for a in range(30) for b in range(a)]
    items = np.array([*near, *draw.integers(0, 1 << 62, BLOCK_SIZE)], np.int64)
    links = linked_in_shard(items, 4)
    assert len({a for a, _ in links} | {b for _, b in links}) == len(near)
    assert len(links) == len(near) - 1


def test_repeated_passages_leave_the_later_document(docs):
    rows = {r.doc_id: r for r in remove_repeated_lines(docs).where("extra = 'kept'").collect()}
    assert rows[6].text == TEXTS[6]
    assert rows[7].text == "other\n\nend of it" and rows[7].removed_lines == 1
    assert rows[9].text == "" and rows[1].text is None and rows[10].text == TEXTS[10]


def test_a_passage_goes_although_other_documents_held_its_lines_first(spark):
    lines = [" ".join(f"w{i}x{k}" for k in range(7)) for i in range(8)]
    passage = "\n".join(lines)
    rows = [*enumerate(lines), (8, f"own start\n{passage}"), (9, f"{passage}\nown end"), (10, f"{lines[0]}\nelse\n{lines[5]}")]
    found = {r.doc_id: r for r in remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()}
    assert (found[9].text, found[9].removed_lines) == ("own end", 8)
    assert all(found[i].text == text for i, text in rows if i != 9)


def test_every_line_of_a_shared_passage_goes(spark):
    # Lines of 1 to 12 words and blank ones; the plain version tries every run, whole and without one inner line.
    draw = np.random.default_rng(8)
    stock = ["", *(" ".join(f"s{i}" for _ in range(1 + i % 12)) for i in range(30))]
    texts = [[stock[i] for i in draw.integers(0, len(stock), 20)] for _ in range(40)]
    for a, b in draw.integers(0, 40, (30, 2)):
        texts[b][5:12] = texts[a][9:16]
        texts[b][8] = f"edit{b}"
    frame = spark.createDataFrame([(i, "\n".join(t)) for i, t in enumerate(texts)], "doc_id long, text string")
    found = {r.doc_id: r.text for r in remove_repeated_lines(frame).collect()}
    seen, deleted = set(), 0
    for i, text in enumerate(texts):
        runs = {}
        for a in range(20):
            for b in range(a + 1, 21):
                for edit in [None, *range(a + 1, b - 1)]:
                    run = tuple("" if k == edit else text[k] for k in range(a, b))
                    if run[0] and run[-1] and len(" ".join(run).split()) >= 10 and ("", "") not in zip(run, run[1:]):
                        runs[a, run] = {k for k in range(a, b) if run[k - a]}
        gone = set().union(*(lines for (_, run), lines in runs.items() if run in seen))
        assert found[i] == "\n".join(line for k, line in enumerate(text) if k not in gone), i
        seen.update(run for _, run in runs)
        deleted += len(gone)
    assert deleted


def test_mix_meets_targets_and_never_takes_a_document_thrice(spark):
    assert fill_targets([10, 100, 0], [5, 2, 1], 165) == [20.0, 145.0, 0.0]
    rows = [(i, "w " * (i % 90), "abc"[i % 3], None) for i in range(900)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, source string, taken string")
    mixed = mix_sources(frame).collect()
    assert sorted(r.doc_id for r in mixed) == list(range(900))
    assert all(0 <= r.taken <= 2 * r.size for r in mixed)
    for source in "abc":
        own = [r for r in mixed if r.source == source]
        assert sum(r.taken for r in own) == pytest.approx(own[0].target, abs=64)
    assert sorted(mixed) == sorted(mix_sources(frame).collect())


def test_mix_holds_the_texts_of_all_drawn_blocks(spark):
    rows = [(i % 250 or None, "\n ".join(f"{'abc'[i % 3]}{i % 250}x{k}" for k in range(i % 90)), None if i % 3 == 2 else "ab"[i % 3]) for i in range(300)]
    rows += rows[:40]
    mix = mix_sources(spark.createDataFrame(rows, "doc_id long, text string, source string")).cache()
    mixed = mix.collect()
    assert collections.Counter((r.doc_id, r.source, r.size) for r in mixed) == collections.Counter((i, s, len(t.split())) for i, t, s in rows)
    texts = {(i, s, len(t.split())): t for i, t, s in rows}
    for row in mixed:
        assert sum(len(p.text.split()) for p in row.passages) == row.taken
        assert all(p.text in texts[row.doc_id, row.source, row.size] for p in row.passages)
    blocks = shard_blocks(mix).collect()
    assert sum(len(b.text.split()) for b in blocks) == sum(r.taken for r in mixed)
    sources = {r.source: r for r in mixed}
    for source, row in sources.items():
        drawn = [b for b in blocks if b.source == source]
        assert sorted(b.draw for b in drawn) == list(range(len(drawn)))
        count = -(-row.source_size // BLOCK_WORDS)
        assert len(drawn) == round(row.target / row.source_size * count)
        short = [b for b in drawn if len(b.text.split()) != BLOCK_WORDS]
        assert len(short) <= 2 and all(len(b.text.split()) == row.source_size % BLOCK_WORDS for b in short)
        first = [b.text for b in drawn if b.draw < count]
        if len(first) == count:  # every word of the source is read once before any is read again
            words = collections.Counter(word for text in first for word in text.split())
            assert words == collections.Counter(word for _, text, s in rows if s == source for word in text.split())


def test_languages_and_quality_on_held_out_texts(spark, sf001):
    documents = spark.read.parquet(os.path.join(sf001, "documents.parquet"))
    labels = spark.read.parquet(os.path.join(sf001, "labels.parquet"))
    learned = documents.where("doc_id % 4 <> 0")
    found = identify_language(documents, fit_languages(learned)).where("doc_id % 4 = 0")
    assert found.where("lang_pred = lang").count() >= 0.98 * found.count()
    model = fit_positive_unlabelled(learned, labels.where("doc_id % 4 <> 0"))
    judged = score_quality(documents, model).where("doc_id % 4 = 0").join(labels, "doc_id")
    assert judged.where("predicted = quality").count() >= 0.95 * judged.count()


def test_a_rare_language_is_learned_beside_a_large_one(spark):
    # Two made-up languages, one with 2,000 texts and one with 4.
    rows = [(i, f"common words number {'abcdefghij'[i % 10]} {'klmnopqrst'[i // 10 % 10] * (1 + i // 100)}", "aa") for i in range(2_000)]
    rows += [(2_000 + i, f"zyx wvuq zzyx {'efgh'[i]}", "bb") for i in range(4)]
    frame = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = identify_language(frame, fit_languages(frame, fit_rows=20, known_words=5, known_grams=5))
    assert found.where("lang = 'bb' and lang_pred = 'bb'").count() == 4
    assert found.where("lang = 'aa' and lang_pred = 'aa'").count() == 2_000


def test_texts_without_letters_have_no_language(docs):
    rows = {r.doc_id: r for r in identify_language(docs, fit_languages(docs)).where("extra = 'kept'").collect()}
    assert rows[1].lang_pred == rows[2].lang_pred == rows[3].lang_pred == "und" and rows[0].lang_pred == "en"
    signs = docs.limit(1).withColumn("text", F.lit("½ ² Ⅷ 42 ٣ _ ?"))
    assert identify_language(signs, fit_languages(docs)).first().lang_pred == "und"


def test_vector_links_equal_brute_force(spark):
    draw = np.random.default_rng(5)
    base = draw.normal(size=(40, 16))
    vectors = np.vstack([base, base[:10] + 0.05 * draw.normal(size=(10, 16)), 3 * base[:5], base[:1]])
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    odd = [(900, None), (901, [0.0] * 16), (902, [float("nan")] * 16), (903, [None] * 16), (904, [])]
    found = {r.vec_id: r for r in near_duplicate_vectors(spark.createDataFrame(rows + odd, "vec_id long, embedding array<double>")).collect()}
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    close = unit @ unit.T >= 0.9
    for i in range(len(vectors)):
        assert found[i].n_links == close[i].sum() - 1
        assert found[i].component_id == np.flatnonzero(close[i]).min()
    assert all(found[i].n_links == 0 and found[i].kept for i, _ in odd)


def test_vectors_of_every_length_link_across_clusters(spark):
    draw = np.random.default_rng(8)
    long, short = draw.normal(size=(3_000, 24)), draw.normal(size=(40, 12))
    # Every vector and a near copy of it, so that the long ones fill several clusters.
    vectors = [*long, *(long + 0.05 * draw.normal(size=long.shape)), *short, *short]
    frame = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], "vec_id long, embedding array<double>")
    found = {r.vec_id: r for r in near_duplicate_vectors(frame).collect()}
    assert all(found[6_000 + i].n_links == 1 and found[6_040 + i].component_id == 6_000 + i for i in range(40))
    unit = np.array(vectors[:6_000])
    unit /= np.linalg.norm(unit, axis=1, keepdims=True)
    true = (unit @ unit.T >= 0.9).sum(axis=1) - 1
    links = np.array([found[i].n_links for i in range(6_000)])
    assert (links <= true).all() and links.sum() >= 0.99 * true.sum() > 0


def test_an_audit_goes_on_until_it_meets_links(spark):
    vectors = np.random.default_rng(6).normal(size=(3_000, 48))
    vectors[1] = vectors[0] + 0.01
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    items = spark.createDataFrame([(i, bytearray(v.tobytes()), 1) for i, v in enumerate(vectors)], "item long, unit binary, copies long")
    assert audit_recall(items, spark.createDataFrame([], "item long, other long, links long")) == 0
    assert audit_recall(items, spark.createDataFrame([(0, 0, 1)], "item long, other long, links long")) == 0.5


def test_empty_tables_give_empty_results(spark):
    empty = spark.createDataFrame([], DDL)
    assert simhash_groups(empty).count() == mix_sources(empty).count() == remove_repeated_lines(empty).count() == 0
    assert near_duplicate_vectors(spark.createDataFrame([], "vec_id long, embedding array<float>")).count() == 0


#: Columns an operator adds, here already present with other values.
CLASHES = {
    "n_tokens": "x", "lang_pred": "x", "score": "x", "predicted": "x", "kept": "x", "n_words": "x", "quality_score": "x",
    "fingerprint": "x", "removed_lines": "x", "token_ids": "x", "decoded": "x", "size": "x", "target": "x", "version": "x",
}


def clashing(frame):
    return frame.withColumns({name: F.lit(value) for name, value in CLASHES.items()})


def every_operator(spark, docs, folder):
    """Each operator over ``docs``, with models fitted on the same rows."""
    labels = spark.createDataFrame([(0, 1), (0, 0), (8, 0), (None, 1), (4, None)], "doc_id long, quality int")
    return {
        "token counts": count_tokens(docs),
        "languages": identify_language(docs, fit_languages(docs)),
        "quality scores": score_quality(docs, fit_positive_unlabelled(docs, labels)),
        "quality rules": quality_rules(docs, fit_quality(docs, labels)),
        "mix": mix_sources(docs),
        "bpe": encode_and_decode(docs, ship_lexicon(docs, count=5)),
        "simhash": simhash_groups(docs),
        "line dedup": remove_repeated_lines(docs),
        "token files": read_token_files(write_token_files(docs, folder, 2), folder),
    }


def test_every_row_comes_back_once_whatever_columns_the_table_has(spark, docs, tmp_root):
    for name, result in every_operator(spark, clashing(docs), tmp_root).items():
        ids = collections.Counter(r.doc_id for r in result.select("doc_id").collect())
        assert ids == collections.Counter([*range(len(TEXTS)), 3, None]), name


def test_no_documents_give_no_rows(spark, tmp_root):
    for name, result in every_operator(spark, spark.createDataFrame([], DDL), tmp_root).items():
        assert result.count() == 0, name


def test_without_known_languages_every_text_is_undetermined(docs):
    model = fit_languages(docs.withColumn("lang", F.lit(None).cast("string")))
    assert {(r.lang_pred, r.score) for r in identify_language(docs, model).collect()} == {("und", 0.0)}


def test_token_counts_of_whole_texts_equal_the_library(spark):
    model = load_model(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    library = Tokenizer(models.Unigram(load_pieces(model), 0, True))
    texts = [*TEXTS, "def f(x):\n    if x:\n\t\treturn  1;\r\n\n\n        # done \n", "a  b   c\n\n日本 語\n", "\n", " "]
    frame = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in count_tokens(frame).collect():
        assert row.n_tokens == len(library.encode(model.normalize(row.text or "")).ids), row.text


def test_token_counts_of_null_blank_and_repeated_texts(docs):
    counts = {r.doc_id: r.n_tokens for r in count_tokens(docs).where("extra = 'kept'").collect()}
    assert counts[1] == counts[2] == 0 and counts[3] == 4  # two spaces in one token, newline, tab, space
    assert counts[0] == counts[9] > 0
    assert counts[8] == 3001  # the last space has no word


def test_very_long_lines_and_words(spark, tmp_root):
    rows = [(1, "x" * 300_000, "en", "a", 0, "kept"), (2, "many words " * 40_000, "en", "a", 0, "kept"), (3, "a\n" * 50_000, "en", "b", 0, "kept")]
    library = Tokenizer.from_file(default_tokenizer())
    long_texts = spark.createDataFrame(rows[1:], DDL)
    for name, result in every_operator(spark, long_texts, tmp_root).items():
        assert result.count() == 2, name
    coded = encode_and_decode(long_texts, ship_lexicon(long_texts)).where("doc_id = 2").first()
    assert coded.token_ids == library.encode(rows[1][1], add_special_tokens=False).ids
    assert quality_rules(spark.createDataFrame(rows[:1], DDL), fit_quality(long_texts, spark.createDataFrame([], "doc_id long, quality int"))).first().word_chars == 300_000


def test_memory_used_to_make_a_model_is_given_back(monkeypatch):
    returned = []
    monkeypatch.setattr("offer_lake.llm.texts.gc.collect", lambda: returned.append("model" in made))
    made = []
    for _ in range(2):
        kept_in_worker("made for a test", "key", lambda: made.append("model"))
    assert made == ["model"] and returned[-1:] == [True]


def test_encoder_looks_up_every_distinct_word_once():
    class Counted(dict):
        lookups = 0

        def get(self, word, default=None):
            self.lookups += 1
            return super().get(word, default)

        def __getitem__(self, word):
            self.lookups += 1
            return super().__getitem__(word)

    bpe = WordBpe(default_tokenizer())
    bpe.words = Counted()
    bpe.encode_texts([b"many words " * 1000, b"", b"many more"])
    assert bpe.words.lookups <= 4  # many, words, more and the nothing after a last space


def test_encoder_remembers_words_only_and_gets_texts_a_few_megabytes_at_a_time(docs):
    bpe = WordBpe(default_tokenizer())
    letters = str.maketrans("0123456789", "abcdefghij")
    text = " ".join(f"x{i}".translate(letters) for i in range(40_000)).encode()
    tracemalloc.start()
    try:
        bpe.encode_texts([text])
        held = tracemalloc.get_traced_memory()[0]
    finally:
        tracemalloc.stop()
    assert len(bpe.words) == 40_000 and held < 200 * 40_000, held
    conf = docs.sparkSession.conf
    conf.unset("spark.sql.execution.arrow.maxBytesPerBatch")
    encode_and_decode(docs, "never opened")
    assert conf.get("spark.sql.execution.arrow.maxBytesPerBatch") == "8m"
