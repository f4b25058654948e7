"""Word counts over text columns and merging counts into stored tallies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from quarry.functions.text import word_tokens
from quarry.operators.relational import column_at

# Oracle for the batch word count over a table ``lines(value)``: lower-case, blank the
# punctuation, drop trailing spaces, split at single spaces (an all-space text gives no token,
# an empty text gives one empty token).
WORD_COUNT_SQL = """
WITH c AS (SELECT regexp_replace(lower(value), '[.,!?\n]', ' ', 'g') AS s FROM {table}
           WHERE value IS NOT NULL),
     w AS (SELECT unnest(string_split(rtrim(s, ' '), ' ')) AS word
           FROM c WHERE s = '' OR rtrim(s, ' ') <> '')
SELECT word, count(*) AS "count" FROM w GROUP BY word
"""


def tokens(df: DataFrame, column: str | int, fold: bool = True, name: str = "word"
           ) -> DataFrame:
    """One row per token of ``column`` (see ``word_tokens``); null text gives none.

    ``column`` is a name, or a zero-based position whose value is rendered as text.
    """
    return df.select(F.explode(word_tokens(column_at(df, column), fold)).alias(name))


def word_count(df: DataFrame, column: str | int, fold: bool = True, drop_empty: bool = False,
               name: str = "word") -> DataFrame:
    """Count tokens of a text column (by name or position): ``(word, count)``.

    ``fold`` lower-cases and blanks ``. , ! ?`` and newlines first; ``drop_empty`` leaves out
    the empty token. Tokens are exploded in the scan stage and partially counted per task,
    so the shuffle carries one row per distinct token per task, however hot a word is.
    """
    toks = tokens(df, column, fold, name)
    if drop_empty:
        toks = toks.where(F.col(name) != "")
    return toks.groupBy(name).agg(F.count(F.lit(1)).alias("count"))


def merge_tallies(stored: DataFrame, new_counts: DataFrame, word: str = "word",
                  count: str = "count") -> DataFrame:
    """Add new word counts to stored tallies.

    Stored rows with a null word or count are ignored and the rest are summed per exact word
    (case kept). Both sides are aggregated before they meet, and the union is summed again,
    so the merge is one shuffle on the word and a missing side simply adds nothing.
    """
    s = (stored.where(F.col(word).isNotNull() & F.col(count).isNotNull())
         .select(F.col(word).alias("word"), F.col(count).cast("long").alias("count")))
    n = new_counts.select(F.col(word).alias("word"), F.col(count).cast("long").alias("count"))
    return s.unionByName(n).groupBy("word").agg(F.sum("count").alias("count"))
