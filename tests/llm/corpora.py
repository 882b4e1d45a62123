"""Small synthetic corpora for the tests."""

import hashlib
import random
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from dealerlake.definitions import build_duckdb_sql
from tests.support import make_df

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    " \t\r\n\x0b\x0c ",
    "\n\n",
    "one",
    "ONE",
    "one  two",
    " One\ttwo ",
    "Ünïcode ÀÉ straße İstanbul ΟΔΟΣ 漢字かな 🙂 é J̌ ǰ",
    "no break space\x85next\x1cfield \x00 nul",
    "it's we'LL 12,345.6 (brackets)... done?! quote' x_y",
    "<|endoftext|> a<|startoftext|>b <|ENDOFTEXT|> <s></s> <unk> <0x41>",
    "▁marked ▁▁ text▁ � ｆｕｌｌ ① ㍿ ﬁn",
    " " * 40 + "x" * 3000 + " " * 19,
]


def random_words(count: int, seed: int, vocabulary: int = 5000) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(vocabulary)}" for _ in range(count)]


def random_text(count: int, seed: int, vocabulary: int = 5000) -> str:
    return " ".join(random_words(count, seed, vocabulary))


def mutate_text(text: str, num_edits: int, seed: int) -> str:
    """Replace ``num_edits`` randomly chosen words with new ones."""
    rng, words = random.Random(seed), text.split(" ")
    for index in rng.sample(range(len(words)), num_edits):
        words[index] = f"new{rng.random()}"
    return " ".join(words)


def assign_doc_ids(texts: list[str | None]) -> dict[int, str | None]:
    """Assign each text a unique random ID, which may be positive or negative."""
    return dict(zip(random.Random(0).sample(range(-(2**40), 2**40), len(texts)), texts))


def make_documents_df(spark: SparkSession, texts: dict | list[tuple]) -> DataFrame:
    rows = list(texts.items()) if isinstance(texts, dict) else texts
    return make_df(spark, "doc_id long, text string", rows)


def read_sample_texts(data_dir: str) -> dict[int, str | None]:
    table = pq.read_table(Path(data_dir, "documents.parquet")).to_pydict()
    return dict(zip(table["doc_id"], table["text"]))


def collect_by_id(df: DataFrame, *columns: str) -> dict:
    """Collect the given columns into a dict keyed by ``doc_id``, asserting that IDs are unique."""
    rows = df.select("doc_id", *columns).collect()
    values_by_id = {
        row[0]: row[1] if len(columns) == 1 else tuple(row[1:]) for row in rows
    }
    assert len(values_by_id) == len(rows)
    return values_by_id


def sha256(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def run_reference_sql(name: str, data_dir: str) -> pa.Table:
    with duckdb.connect() as connection:
        connection.read_parquet(f"{data_dir}/documents.parquet").create_view(
            "documents"
        )
        return connection.sql(build_duckdb_sql(f"llm/{name}")).to_arrow_table()
