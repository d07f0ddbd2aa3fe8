"""Builders for small test corpora. All text is synthetic."""

import random
import re
from collections import Counter
from collections.abc import Iterable, Sequence
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from beatbook.operators.relational import create_small_dataframe

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Column names that the operators also use, plus one that requires quoting.
CONFLICTING_COLUMN_NAMES = """
    row key place others count chunk class tokens node content owner lot members words lines windows
    host size draw block shard slot degree cluster pool occurrence n_tokens kept held_out score
    truth fold toxic chances secrets token_ids decoded digest position _lane _cell odd.name
""".split()


def generate_text(seed: int | str, n_words: int, vocabulary: int = 5000) -> str:
    """Generate ``n_words`` random synthetic words from a vocabulary of the given size."""
    rng = random.Random(seed)
    return " ".join(_make_word(rng.randrange(vocabulary)) for _ in range(n_words))


def apply_random_edits(
    text: str, seed: int, n_edits: int, vocabulary: int = 5000
) -> str:
    """Apply up to ``n_edits`` random word substitutions, insertions or deletions."""
    rng, words = random.Random(seed), text.split()
    for _ in range(n_edits):
        pos = rng.randrange(len(words))
        replacement = [_make_word(rng.randrange(vocabulary))] * rng.randrange(2)
        words[pos : pos + rng.randrange(2)] = replacement
    return " ".join(words)


def make_edge_case_rows() -> list[tuple]:
    """Return (doc_id, text, source) rows with nulls, empty or long text, and duplicate rows/IDs."""
    return [
        (-7, None, "a"),
        (901, "", None),
        (902, " \t\r\n\x0b\x0c", "a"),
        (903, "one", "b"),
        (904, "ONE", "b"),
        (905, "École ÉCOLE no\xa0break \x00 \x1c \x85 日本語 🙂 İ K", "b"),
        (906, generate_text("long", 60_000), "a"),
        (907, generate_text("twice", 30), "c"),
        (907, generate_text("twice", 30), "c"),
        (907, generate_text("other", 30), "c"),
        (None, generate_text("twice", 30), None),
        (None, generate_text("nameless", 30), "c"),
        (None, None, None),
        (2**63 - 1, generate_text("extreme", 12), "a"),
        (-(2**63), generate_text("extreme", 12), "a"),
    ]


def documents(
    spark: SparkSession, rows: Iterable[tuple], n_partitions: int = 3
) -> DataFrame:
    """Build documents from (doc_id, text[, source]) rows, adding columns with conflicting names."""
    records = [
        (doc_id, text, None, source[0] if source else "web", text and len(text) or None)
        for doc_id, text, *source in rows
    ]
    df = create_small_dataframe(spark, records, DOCUMENTS_SCHEMA).repartition(
        n_partitions
    )
    return df.withColumns({name: lit("extra") for name in CONFLICTING_COLUMN_NAMES})


def write_corpus(
    data_dir: Path, rows: Sequence[tuple], toxic_by_id: dict[int, int] | None = None
) -> str:
    """Write (doc_id, text, source) rows as the ``documents`` table, plus a ``labels`` table."""
    ids, texts, sources = zip(*rows) if rows else ((), (), ())
    columns = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        "lang": pa.nulls(len(rows), pa.string()),
        "source": pa.array(sources, pa.string()),
        "n_chars": pa.array(
            [None if text is None else len(text) for text in texts], pa.int64()
        ),
    }
    pq.write_table(pa.table(columns), data_dir / "documents.parquet")
    labels = {
        "doc_id": pa.array(list(toxic_by_id or {}), pa.int64()),
        "toxic": pa.array(list((toxic_by_id or {}).values()), pa.int32()),
    }
    pq.write_table(pa.table(labels), data_dir / "labels.parquet")
    return str(data_dir)


def read_rows(data_dir: str, *columns: str, table: str = "documents") -> list[tuple]:
    """Read the given columns of a Parquet table as row tuples."""
    arrow_table = pq.read_table(f"{data_dir}/{table}.parquet")
    return list(zip(*(arrow_table[name].to_pylist() for name in columns)))


def collect_multiset(df: DataFrame, *columns: str) -> Counter:
    """Collect rows as an unordered multiset, selecting only ``columns`` if any are given."""
    return Counter(map(tuple, (df.select(*columns) if columns else df).collect()))


def split_words(text: str | None, fold: bool = False) -> list[str]:
    """Split text on ASCII whitespace, lowercasing A-Z if ``fold`` is set."""
    text = text or ""
    return re.findall(r"[^ \t-\r]+", text.encode().lower().decode() if fold else text)


def _make_word(word_id: int) -> str:
    return "".join(
        "bdgklmnprz"[int(digit)] + "aeiou"[int(digit) % 5] for digit in str(word_id)
    )
