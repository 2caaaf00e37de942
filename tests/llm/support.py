"""Helpers for building small test corpora. All text is synthetic."""

from __future__ import annotations

import random
import re
import uuid
from collections.abc import Callable, Iterable
from pathlib import Path
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tollscope.runtime import create_small_dataframe

Outcome = TypeVar("Outcome")

SYLLABLES = "ba ke mi no ru sa te vo lan der fis gon hul pré zü".split()

# Names that the operators use for their intermediate and output columns.
CONFLICTING_COLUMN_NAMES = """id a b row key block packed salt sketch bucket component kept removed n_bytes measures
failed n_words features label score secrets start candidate indicated folded trigram matches ids windows
words toxic quality sender receiver shard turn distance rank group hash presented node parent slot level
width position part kind copies text_key groups links pair version set cell bookmarks remains found
text_hash""".split()


def random_prose(seed: object, num_words: int) -> str:
    """Generate multi-line text of made-up words. Texts from different seeds share no long passage."""
    rng = random.Random(seed)
    words = [
        "".join(rng.choices(SYLLABLES, k=rng.randint(1, 4))) for _ in range(num_words)
    ]
    return "".join(
        word + rng.choices([" ", ", ", ". ", ".\n"], [24, 1, 2, 1])[0] for word in words
    ).strip()


def log_lines(
    seed: object,
    num_lines: int,
    message: str = "connection accepted from the remote peer",
) -> str:
    """Generate log lines consisting of a fixed message between two random ids."""
    rng = random.Random(seed)
    return "\n".join(
        f"{rng.randbytes(8).hex()} {message} {rng.randbytes(8).hex()}"
        for _ in range(num_lines)
    )


def templated_text(seed: object, fields: int = 16, values: int = 10) -> str:
    """Generate fixed 14-word phrases, each followed by a random value from a small set."""
    rng = random.Random(seed)
    return " ".join(
        f"{random_prose(f'phrase {n}', 14)} value{rng.randrange(values)}"
        for n in range(fields)
    )


def measure_shuffle_bytes(
    spark: SparkSession, log_dir: Path, action: Callable[[], Outcome]
) -> tuple[Outcome, int]:
    """Run ``action`` and return its result and shuffle bytes written, taken from an event log in ``log_dir``."""
    context = spark.sparkContext._jsc.sc()
    jvm = spark._jvm
    log_name = uuid.uuid4().hex
    conf = context.getConf()
    for option in ("compress", "rolling.enabled"):
        conf.set(f"spark.eventLog.{option}", "false")
    log_uri = jvm.java.net.URI(log_dir.as_uri())
    listener = jvm.org.apache.spark.scheduler.EventLoggingListener(
        log_name, jvm.scala.Option.empty(), log_uri, conf
    )
    listener.start()
    context.listenerBus().waitUntilEmpty()
    context.addSparkListener(listener)
    try:
        result = action()
        context.listenerBus().waitUntilEmpty()
    finally:
        context.removeSparkListener(listener)
        listener.stop()
    bytes_written = re.findall(
        r'"Shuffle Bytes Written":(\d+)', (log_dir / log_name).read_text()
    )
    return result, sum(map(int, bytes_written))


def documents_table(spark: SparkSession, rows: Iterable[tuple]) -> DataFrame:
    return create_small_dataframe(spark, rows, {"doc_id": "bigint", "text": "string"})


def labels_table(
    spark: SparkSession, rows: Iterable[tuple], label_col: str
) -> DataFrame:
    return create_small_dataframe(spark, rows, {"doc_id": "bigint", label_col: "int"})


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: F.lit("theirs") for name in [*CONFLICTING_COLUMN_NAMES, "dotted.name"]}
    )


def edge_case_rows(first_id: int = 9000) -> list[tuple]:
    """Return rows with null, empty, blank, non-ASCII and very long texts, plus a duplicate row and null ids."""
    texts = [
        None,
        "",
        " \t\n\x0b\x0c\r ",
        "x",
        "Ünï çødé 日本語 😀\u00a0\u2003\x1c\x00 end",
        random_prose("long", 30_000),
    ]
    duplicate_row = (first_id + 50, random_prose("twice", 40))
    return [
        *enumerate(texts, first_id),
        duplicate_row,
        duplicate_row,
        (None, random_prose("nameless", 40)),
        (None, None),
    ]
