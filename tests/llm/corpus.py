"""Small test corpora. All text is synthetic."""

import random
from collections.abc import Iterable, Sequence

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

SYLLABLES = {
    "en": "th er on an re he in ed nd ha at ing tion".split(),
    "de": "sch ung keit ein ver ber ü ö ach lich tz ge ß".split(),
    "fr": "eau oi é è que ment aux le ier ç elle ai ou".split(),
}

# Names that collide with the operators' internal columns, plus one that requires quoting.
CLASHING_COLUMNS = (
    *"col count size draw rank salt score label locator node region word matches copies target".split(),
    *"kept keep_id row_no whole quota doc verdict payload digest host votes".split(),
    "odd.name",
)


def words(rng: random.Random, count: int, lang: str = "en") -> list[str]:
    return [
        "".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(count)
    ]


def prose(rng: random.Random, count: int, lang: str = "en") -> str:
    return " ".join(
        word + rng.choice(["", "", "", "", "", ",", ".", ".\n"])
        for word in words(rng, count, lang)
    )


def apply_random_edits(
    rng: random.Random, original: Sequence[str], num_edits: int
) -> list[str]:
    """Return a copy of ``original`` with random word substitutions, insertions and deletions."""
    edited = [*original]
    for _ in range(num_edits):
        index, (num_removed, num_added) = rng.randrange(len(edited)), rng.choice(
            [(1, 1), (0, 1), (1, 0)]
        )
        edited[index : index + num_removed] = words(rng, num_added)
    return edited


def table(
    spark: SparkSession, rows: Iterable[tuple], schema: str = "doc_id long, text string"
) -> DataFrame:
    struct_type = StructType.fromDDL(schema)
    records = [dict(zip(struct_type.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct_type)), struct_type
    )


def with_clashing_columns(df: DataFrame) -> DataFrame:
    return df.select("*", *(lit("extra").alias(name) for name in CLASHING_COLUMNS))


def make_edge_case_documents() -> list[tuple]:
    """Build documents with null, empty, blank and very long text, null ids, duplicate ids and rows, and special characters."""
    rng = random.Random(0)
    long_text = prose(rng, 60_000)
    duplicate_text = prose(rng, 30)
    return [
        (-(2**63), "the least id"),
        (9001, None),
        (9002, ""),
        (9003, " \t\r\n\x0b\x0c"),
        (9004, long_text),
        (9005, long_text + " and one more sentence"),
        (9006, "x" * 70_000),
        (9007, duplicate_text),
        (9007, duplicate_text),
        (9007, prose(rng, 30)),
        (None, duplicate_text),
        (None, prose(rng, 20)),
        (None, None),
        (
            9008,
            "İstanbul ΣΊΣΥΦΟΣ 浦发银行 😀 \x00 \x1c\x85 it's <|endoftext|> é×é, 1,5.",
        ),
    ]


def junk(rng: random.Random, count: int) -> str:
    """Generate deliberately corrupted text: a navigation menu, all caps, stray symbols or a single repeated word."""
    tokens = words(rng, count)
    return rng.choice(
        [
            " | ".join(tokens),
            "!! ".join(tokens).upper(),
            "$$$ ".join(tokens),
            " ".join(tokens[:1] * count),
        ]
    )
