"""Text column functions: trimming, slugs, accent folding and tokens.

Spark has no Unicode normalisation function, so the two helpers that need
NFKD (slugs and accent folding) are vectorised pandas UDFs.  Everything
else stays in JVM expressions.
"""

from __future__ import annotations

import unicodedata

import pandas as pd
from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.types import StringType

# Characters removed by ``clean``: ASCII whitespace, the no-break space and
# the other Unicode space separators, as Python's str.strip would.
WHITESPACE = (
    " \t\n\r\x0b\x0c\x1c\x1d\x1e\x1f\x85\xa0\u1680"
    "\u2000\u2001\u2002\u2003\u2004\u2005\u2006\u2007\u2008\u2009\u200a"
    "\u2028\u2029\u202f\u205f\u3000"
)

# Splits text into words: every run of characters that are not Unicode
# letters or digits is a separator.
NON_WORD = r"[^\p{L}\p{N}]+"

# A range that may go into a landing path: two non-negative integers.
# ``\z`` rather than ``$`` so that a trailing newline does not pass.
RANGE_PATTERN = r"^[0-9]+-[0-9]+\z"


def strip(col: Column | str) -> Column:
    """Remove leading and trailing whitespace of any kind."""
    return F.btrim(F.col(col) if isinstance(col, str) else col, F.lit(WHITESPACE))


def clean(col: Column | str) -> Column:
    """Stripped text, or null when nothing but whitespace is left."""
    return F.nullif(strip(col), F.lit(""))


def _drop_marks(text: str) -> str:
    decomposed = unicodedata.normalize("NFKD", text)
    return "".join(ch for ch in decomposed if not unicodedata.combining(ch))


def slug_text(query: str | None) -> str | None:
    """Directory-safe form of a search keyword.

    Strip, lower-case, turn each whitespace run into ``_``, keep only
    letters, digits, ``_`` and ``-``, then decompose (NFKD) and drop the
    combining marks, so that ``Développeur`` and ``developpeur`` agree.
    """
    if query is None:
        return None
    words = query.strip().lower().split()
    joined = "_".join(words)
    kept = "".join(ch for ch in joined if ch.isalnum() or ch in "_-")
    return _drop_marks(kept)


def fold_text(text: str | None) -> str | None:
    """Lower-case text with accents and other combining marks removed."""
    if text is None:
        return None
    return _drop_marks(text.lower())


@F.pandas_udf(StringType())
def _slug_udf(queries: pd.Series) -> pd.Series:
    return queries.map(slug_text, na_action="ignore")


@F.pandas_udf(StringType())
def _fold_udf(texts: pd.Series) -> pd.Series:
    return texts.map(fold_text, na_action="ignore")


def slug(col: Column | str) -> Column:
    """Column form of :func:`slug_text`."""
    return _slug_udf(F.col(col) if isinstance(col, str) else col)


def folded(col: Column | str) -> Column:
    """Column form of :func:`fold_text`."""
    return _fold_udf(F.col(col) if isinstance(col, str) else col)


def words(folded_col: Column) -> Column:
    """Array of the non-empty words of an already folded text."""
    return F.filter(F.split(folded_col, NON_WORD), lambda w: w != F.lit(""))


def valid_range(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.coalesce(c.rlike(RANGE_PATTERN), F.lit(False))


def range_start(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.when(valid_range(c), F.substring_index(c, "-", 1).try_cast("bigint"))


def range_end(col: Column | str) -> Column:
    c = F.col(col) if isinstance(col, str) else col
    return F.when(valid_range(c), F.substring_index(c, "-", -1).try_cast("bigint"))


# DuckDB form of the slug, for reference SQL over the stored tables: strip
# blanks, lower-case, blank runs to '_', keep letters, digits, '_' and '-',
# remove accents.  ``{q}`` is the query expression.
SLUG_SQL = (
    "strip_accents(regexp_replace(regexp_replace(lower(regexp_replace({q}, "
    "'^[\\s\\p{{Z}}]+|[\\s\\p{{Z}}]+$', '', 'g')), '[\\s\\p{{Z}}]+', '_', 'g'), "
    "'[^\\p{{L}}\\p{{N}}_-]', '', 'g'))"
)

# DuckDB form of :func:`words` over :func:`folded` text, for reference SQL.
WORDS_SQL = (
    "list_filter(regexp_split_to_array(strip_accents(lower(COALESCE({x}, ''))), '[^\\p{{L}}\\p{{N}}]+'), "
    "lambda w: w <> '')"
)

# DuckDB form of :func:`clean`: strip the same whitespace set, blank as null.
CLEAN_SQL = "NULLIF(trim({x}, " + " || ".join(f"chr({ord(c)})" for c in WHITESPACE) + "), '')"


# Characters that never fold into a letter or digit: whitespace, punctuation
# and control characters.  Text is cut on them before folding.
RAW_SPLIT = r"[\p{Z}\p{P}\p{C}]+"


def word_rows(df, id_col: str, *text_cols: str):
    """Distinct (id, word) of the folded words of ``text_cols``.

    Equal to exploding :func:`words` of :func:`folded` text, but the text is
    first cut into raw pieces in the JVM and only the distinct pieces (the
    vocabulary) go through the Python folding, so Python work grows with
    the vocabulary rather than with the corpus.
    """
    pieces = F.flatten(F.array(*[
        F.coalesce(F.split(F.col(c), RAW_SPLIT), F.array().cast("array<string>")) for c in text_cols
    ]))
    raw = df.select(id_col, F.explode(F.array_distinct(pieces)).alias("raw")).where(F.col("raw") != "")
    vocab = raw.select("raw").distinct().select("raw", F.explode(words(folded("raw"))).alias("token"))
    return raw.join(vocab, "raw").select(id_col, "token").distinct()
