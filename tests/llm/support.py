"""Helpers for building small test corpora. All text is synthetic."""

from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.functions import lit

from shipmatch.llm.corpus import SCHEMAS
from tests.support import ARROW_TYPES

SYLLABLES = (
    "ba den fi gor hul ja kem lo mur né ob pi quen ros su tal ü vin wo zer".split()
)
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\v\f",
    "one",
    "Ünï CODE É 😀 \x00 x\x1cy z",
    "a" * 3000,
]


def words(rng, count):
    return [
        "".join(rng.choices(SYLLABLES, k=rng.choice([1, 2, 2, 3])))
        for _ in range(count)
    ]


def random_text(rng, num_sentences=10):
    return " ".join(
        " ".join(words(rng, 10)).capitalize() + "." for _ in range(num_sentences)
    )


def edited(rng, text, num_edits):
    """Return ``text`` with ``num_edits`` words replaced by random ones."""
    tokens = text.split(" ")
    for position in rng.sample(range(len(tokens)), num_edits):
        tokens[position] = f"w{rng.getrandbits(40)}"
    return " ".join(tokens)


def _make_arrow_table(ddl, rows):
    schema = pa.schema(
        [
            (name, ARROW_TYPES[type_name])
            for name, type_name in map(str.split, ddl.split(","))
        ]
    )
    return pa.Table.from_pylist([dict(zip(schema.names, row)) for row in rows], schema)


def make_corpus_df(spark, table_name, rows):
    """Create a corpus DataFrame with three partitions. Columns omitted from the rows are null."""
    return spark.createDataFrame(
        _make_arrow_table(SCHEMAS[table_name], rows)
    ).repartition(3)


def with_conflicting_columns(df, *column_names):
    """Add the given columns, plus one whose name contains a dot and a space."""
    return df.withColumns({name: lit("extra") for name in (*column_names, "a.b c")})


def write_corpus(output_dir, **tables):
    for name, schema in SCHEMAS.items():
        pq.write_table(
            _make_arrow_table(schema, tables.get(name, [])),
            Path(output_dir) / f"{name}.parquet",
        )
    return str(output_dir)
