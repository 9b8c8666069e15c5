"""Mixing sources to target weights.

The words of every source are packed into blocks of fixed length.  Output
shards draw how many blocks they take from each source (a multinomial draw);
the draws of a source are numbered through all shards, and a pseudorandom
permutation of its block numbers turns each draw into a block.  Joining the
drawn numbers with the blocks gives the mix: the passages each shard takes from
each document, from which :func:`shard_blocks` puts the shards together.

Everything is built-in DataFrame work.  Only one row per source, the figures
the weights apply to, passes through the driver.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from offer_lake import session
from offer_lake.llm.texts import text_version

#: Words in a block.
BLOCK_WORDS = 64
#: Blocks in an output shard.
SHARD_BLOCKS = 16_384
#: Documents of a source whose places are summed up together, about.
RUN_DOCUMENTS = 1_000
#: Times a source may be read at most.
MOST_PASSES = 2

WORD = r"[^\x20\x09-\x0D]+"
#: A word with the white space after it, the first one also with that before it.
SPACED_WORD = rf"(?:\A[\x20\x09-\x0D]+)?{WORD}[\x20\x09-\x0D]*"

#: Words of a document that a shard takes: ``first`` counts those before them in
#: the document, ``offset`` those before them in the drawn block.
SPAN = "struct<shard: bigint, draw: bigint, offset: bigint, first: bigint, words: bigint>"


def fill_targets(sizes: Sequence[int], weights: Sequence[float], total: float) -> list[float]:
    """Share ``total`` by weight; no share exceeds ``MOST_PASSES`` times its size.

    What a full source can't take is shared again among the others.
    """
    targets = [0.0] * len(sizes)
    open_ = {i for i, size in enumerate(sizes) if size > 0}
    while open_:
        left = total - sum(t for i, t in enumerate(targets) if i not in open_)
        unit = left / sum(weights[i] for i in open_)
        full = {i for i in open_ if weights[i] * unit > MOST_PASSES * sizes[i]}
        for i in full or open_:
            targets[i] = float(MOST_PASSES * sizes[i]) if full else weights[i] * unit
        open_ = open_ - full if full else set()
    return targets


def permuted(index: Column, size: Column, *key: Column, rounds: int = 16) -> Column:
    """Place of ``index`` in a pseudorandom order of 0 to ``size`` - 1.

    The swap-or-not shuffle (Hoang, Morris and Rogaway, 2012): each round
    pairs the numbers off and swaps a pair or not by a hash of it, so
    different numbers keep different places whatever the size.
    """
    def swap(at: Column, turn: Column) -> Column:
        partner = F.pmod(F.pmod(F.xxhash64(turn, *key), size) - at, size)
        return F.when(F.xxhash64(F.greatest(at, partner), turn, *key) % 2 == 0, at).otherwise(partner)

    # Never null, which spares Spark from working it out once more to filter nulls before a join.
    return F.coalesce(F.aggregate(F.sequence(F.lit(1), F.lit(rounds)), index, swap), F.lit(0))


def placed_documents(sized: DataFrame, runs: int) -> DataFrame:
    """``sized`` with ``start``: the words of the source that lie before each document.

    Documents are summed up in runs dealt by a hash and the runs of a source
    after one another, so no task holds a whole source.
    """
    dealt = sized.withColumn("run", F.pmod(F.xxhash64("doc_id", "version"), F.lit(runs)))
    before = Window.partitionBy("place", "run").orderBy("doc_id", "version", "size").rowsBetween(Window.unboundedPreceding, -1)
    earlier = Window.partitionBy("place").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
    bases = dealt.groupBy("place", "run").agg(F.sum("size").alias("words")).select(
        "place", "run", F.coalesce(F.sum("words").over(earlier), F.lit(0)).alias("base")
    )
    return (
        dealt.withColumn("within", F.coalesce(F.sum("size").over(before), F.lit(0)))
        .join(bases, ["place", "run"]).withColumn("start", F.col("base") + F.col("within")).drop("run", "base", "within")
    )


def drawn_blocks(sources: DataFrame, edges: list[int], seed: int) -> DataFrame:
    """(place, shard, draw, block): every draw of every shard.

    ``edges`` are the running sums of the blocks each source owes.  A source
    drawn too often in all stops at what it owes; a closing shard takes what
    others still owe, so every source comes out at its target.
    """
    spark = sources.sparkSession
    ticket = F.pmod(F.xxhash64("id", F.lit(seed)), F.lit(edges[-1]))
    drawn = spark.range(edges[-1]).select(
        F.floor(F.col("id") / SHARD_BLOCKS).alias("shard"),
        F.size(F.filter(F.array(*map(F.lit, edges)), lambda edge: edge <= ticket)).alias("place"),
    ).groupBy("place", "shard").agg(F.count("*").alias("n"))
    closing = sources.select("place", F.lit(edges[-1] // SHARD_BLOCKS + 1).alias("shard"), F.col("owed").alias("n"))
    before = Window.partitionBy("place").orderBy("shard").rowsBetween(Window.unboundedPreceding, -1)
    numbered = (
        drawn.union(closing).withColumn("first", F.coalesce(F.sum("n").over(before), F.lit(0)))
        .join(F.broadcast(sources), "place")
        .withColumn("last", F.least(F.col("first") + F.col("n"), F.col("owed")) - 1).where("first <= last")
    )
    # A few rows stand for all draws here, so they are dealt out by number, not by size.
    tasks = int(spark.conf.get("spark.sql.shuffle.partitions"))
    draws = numbered.repartition(tasks, "place", "shard").select("place", "shard", "blocks", F.explode(F.sequence("first", "last")).alias("draw"))
    reading = F.floor(F.col("draw") / F.col("blocks"))
    return draws.select(
        "place", "shard", "draw", permuted(F.col("draw") % F.col("blocks"), F.col("blocks"), "place", reading, F.lit(seed)).alias("block")
    )


def drawn_spans(placed: DataFrame, draws: DataFrame) -> DataFrame:
    """(key, size, copies): what the shards take of every document.

    Rows that agree in ``key`` hold the same text; ``copies`` has an array of
    spans for each of them.
    """
    length = F.lit(BLOCK_WORDS)
    end = F.col("start") + F.col("size")
    pieces = placed.withColumn("block", F.explode(F.sequence(F.floor(F.col("start") / length), F.floor((end - 1) / length))))
    begin = F.greatest("start", F.col("block") * length)
    span = F.struct(
        "shard", "draw", (begin - F.col("block") * length).alias("offset"), (begin - F.col("start")).alias("first"),
        (F.least(end, (F.col("block") + 1) * length) - begin).alias("words"),
    ).cast(SPAN)
    # Both sides grow with the corpus, so neither may be broadcast, however small Spark takes it for.
    taken = pieces.join(draws.hint("merge"), ["place", "block"], "left").select(
        F.struct("doc_id", "source", "version").alias("key"), "size", "start", F.when(F.col("shard").isNotNull(), span).alias("span")
    )
    return (
        taken.repartition("key").groupBy("key", "size", "start").agg(F.array_sort(F.collect_list("span")).alias("spans"))
        .groupBy("key", "size").agg(F.array_sort(F.collect_list(F.struct("start", "spans"))).alias("copies"))
    )


def cut_passages(text: Column, spans: Column) -> Column:
    """The words of every span with their white space; the text is cut into words once."""
    def passages(words: Column) -> Column:
        return F.transform(spans, lambda span: F.struct(
            span["shard"].alias("shard"), span["draw"].alias("draw"), span["offset"].alias("offset"),
            F.array_join(F.slice(words, (span["first"] + 1).cast("int"), span["words"].cast("int")), "").alias("text"),
        ))

    return F.transform(F.array(F.regexp_extract_all(text, F.lit(SPACED_WORD), F.lit(0))), passages)[0]


def mix_sources(documents: DataFrame, weights: Sequence[float] = (5, 2, 1), share: float = 1.5, seed: int = 7) -> DataFrame:
    """The passages that the mix takes of each document.

    Sources in code-point order, null last, take ``weights`` in turn and
    together share ``share`` times the words of all documents; a source gives
    twice its words at most.  Returns one row per document: ``doc_id``,
    ``version`` (hash of the text), ``source``, ``size``, ``source_size``,
    ``target``, ``taken``, which counts words taken twice twice, and
    ``passages``, an array of (shard, draw, offset, text): the output shard, the
    number of the draw within the source, the words before the passage in the
    drawn block, and its text.  Null and empty texts have size 0 and give
    nothing.  The same input gives the same mix; it is read twice.
    """
    spark = documents.sparkSession
    session.ensure_checkpoint_dir(spark)
    # A struct as key, because null ids and sources are equal to each other within one.
    keyed = documents.select(F.struct("doc_id", "source", text_version().alias("version")).alias("key"), "text")
    sized = keyed.select("key.*", F.coalesce(F.regexp_count("text", F.lit(WORD)), F.lit(0)).cast("long").alias("size")).checkpoint()
    found = sized.groupBy("source").agg(F.sum("size").alias("size"), F.count("*").alias("n")).orderBy(F.asc_nulls_last("source")).collect()
    sizes = [r["size"] for r in found]
    targets = fill_targets(sizes, [weights[i % len(weights)] for i in range(len(found))], share * sum(sizes))
    blocks = [-(-size // BLOCK_WORDS) for size in sizes]
    owed = [round(t / size * b) if size else 0 for t, size, b in zip(targets, sizes, blocks)]
    sources = spark.createDataFrame(
        [(i, r["source"], size, t, b, o) for i, (r, size, t, b, o) in enumerate(zip(found, sizes, targets, blocks, owed))],
        f"place int, named {sized.schema['source'].dataType.simpleString()}, source_size long, target double, blocks long, owed long",
    )
    known = F.broadcast(sources.drop("blocks", "owed"))
    same_source = F.col("source").eqNullSafe(F.col("named"))
    columns = ["doc_id", "version", "source", "size", "source_size", "target"]
    edges = [sum(owed[:i + 1]) for i in range(len(owed))]
    if not edges or not edges[-1]:
        nothing = F.array().cast("array<struct<shard: bigint, draw: bigint, offset: bigint, text: string>>")
        return sized.join(known, same_source).select(*columns, F.lit(0).cast("long").alias("taken"), nothing.alias("passages"))

    placed = placed_documents(sized.where("size > 0").join(known, same_source), max(sum(r["n"] for r in found) // RUN_DOCUMENTS, 1))
    copies = drawn_spans(placed, drawn_blocks(sources.select("place", "blocks", "owed"), edges, seed))
    numbered = keyed.withColumn("copy", F.row_number().over(Window.partitionBy("key").orderBy("key")))
    spans = F.coalesce(F.element_at("copies", F.col("copy"))["spans"], F.array().cast(f"array<{SPAN}>"))
    mixed = numbered.join(copies.hint("merge"), "key", "left").select(
        "key.*", "text", F.coalesce("size", F.lit(0)).cast("long").alias("size"), spans.alias("spans")
    )
    return mixed.join(known, same_source).select(
        *columns, F.aggregate("spans", F.lit(0).cast("long"), lambda total, span: total + span["words"]).alias("taken"),
        cut_passages(F.col("text"), F.col("spans")).alias("passages"),
    )


def shard_blocks(mixed: DataFrame) -> DataFrame:
    """(shard, source, draw, text): the drawn blocks that make up the output shards.

    ``mixed`` is what :func:`mix_sources` returned.  Where a block runs on into
    the next document, a line break parts the two.
    """
    return (
        mixed.select("source", F.inline("passages")).groupBy("shard", "source", "draw")
        .agg(F.array_join(F.array_sort(F.collect_list(F.struct("offset", "text")))["text"], "\n").alias("text"))
    )
