"""Small test corpora and helpers. All texts are synthetic."""

from __future__ import annotations

import hashlib
import os
import random
import re
import string
from collections.abc import Iterable, Sequence
from functools import cache
from pathlib import Path

import pyarrow.parquet as pq
from pyspark.sql import DataFrame
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from tests.support import make_arrow_table, make_dataframe

COLUMNS = {
    "documents": {
        "doc_id": "bigint",
        "text": "string",
        "lang": "string",
        "source": "string",
        "n_chars": "bigint",
    },
    "benchmark": {"item_id": "bigint", "text": "string"},
    "pages": {"page_id": "bigint", "url": "string", "html": "string"},
    "conversations": {
        "conv_id": "bigint",
        "turn": "bigint",
        "role": "string",
        "text": "string",
    },
}
# Column names that the operators use internally, plus two that need quoting.
CLASHING_NAMES = (
    "n_words KEPT secrets fingerprint block trained node label row score ids host template part "
    "window n_tokens start log messages a.b odd`name"
).split()

_LOWER = str.maketrans(string.ascii_uppercase, string.ascii_lowercase)


def generate_prose(seed: int, num_words: int) -> str:
    """Generate seeded text that mixes random words with English stop words."""
    rng = random.Random(seed)
    return " ".join(
        (
            rng.choice(("the", "of", "and", "to"))
            if rng.random() < 0.25
            else "".join(rng.choices(string.ascii_lowercase, k=rng.randint(3, 9)))
        )
        for _ in range(num_words)
    )


EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c",
    "one",
    "One  TWO\tthree\n",
    "one two three",
    "a a a a a a a",
    "Ärger ärger İstanbul ß 𝔘𝔫𝔦 😀😀 日本語のテキスト no break \x00 nul",
    "line\nline\n \n \nline \nline\r\n#*$%&|<>",
    "12345 67890",
    "x" * 30_000,
    generate_prose(1, 30_000),
]


def edge_case_rows() -> list[tuple]:
    """Return the edge-case texts with IDs, plus a duplicate row, a duplicate ID and two null IDs."""
    duplicate_text = generate_prose(2, 80)
    extra_rows = [
        (100, duplicate_text),
        (100, duplicate_text),
        (100, generate_prose(3, 80)),
        (None, duplicate_text),
        (None, None),
    ]
    return [*enumerate(EDGE_CASE_TEXTS), *extra_rows]


def documents(spark, rows: Iterable[Sequence]) -> DataFrame:
    """Create a documents DataFrame from (doc_id, text) pairs."""
    return make_dataframe(spark, rows, COLUMNS["documents"])


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("extra").alias(name) for name in CLASHING_NAMES))


def write_corpus(folder: Path, **tables: Iterable[Sequence]) -> str:
    """Write the corpus tables to a folder as Parquet. Omitted tables are written empty."""
    for name, columns in COLUMNS.items():
        pq.write_table(
            make_arrow_table(tables.get(name, []), columns), folder / f"{name}.parquet"
        )
    return str(folder)


def read_rows(data_dir: str, table: str, *columns: str) -> list[tuple]:
    arrow_table = pq.read_table(
        Path(data_dir, f"{table}.parquet"), columns=list(columns)
    )
    return list(zip(*arrow_table.to_pydict().values()))


def split_words(text: str | None, pattern: str = r"[^\x20\x09-\x0D]+") -> list[str]:
    return re.findall(pattern, (text or "").translate(_LOWER))


def sha256(content: str | bytes) -> str:
    return hashlib.sha256(
        content.encode() if isinstance(content, str) else content
    ).hexdigest()


@cache
def library_tokenizer() -> Tokenizer:
    return Tokenizer.from_file(
        str(Path(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    )


def reference_token_ids(text: str | None) -> list[int]:
    return library_tokenizer().encode(text or "", add_special_tokens=False).ids


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def assert_no_python_udfs(df: DataFrame) -> None:
    assert not re.search("Python|Pandas|InArrow", get_executed_plan(df))
