"""The landing zone: routing local files to object keys, envelopes, and writes.

Loan files arrive as bare JSON arrays named like
`ibrd_snapshot_<anything>_<M-d-yyyy>.json`; the feed comes from a whole
`_`-separated token ('ida' wins over 'ibrd', case ignored) and the snapshot
date from the text between the last '_' and the next '.'.  A routed file is
landed as `loan-snapshots/<feed>/<yyyy-MM-dd>/<file name>`, wrapped in an
envelope with its snapshot date and upload date.  FX documents are wrapped
with their UTC fetch time under `fx-rates/<date>/fx_rates_<date>_<HHmmss>.json`.

Object keys are written once: an existing key is never overwritten, so the
first landing of a file wins.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from loanstar.sources.documents import parsed

DATE_PATTERN = "M-d-yyyy"


def file_date_text(file_name: str | Column = "file_name") -> Column:
    """Text between the last '_' and the following '.'; NULL when the name has no '_'."""
    name = F.col(file_name) if isinstance(file_name, str) else file_name
    after = F.substring_index(name, "_", -1)
    return F.when(F.instr(name, "_") > 0, F.substring_index(after, ".", 1))


def file_feed(file_name: str | Column = "file_name") -> Column:
    """'ida' or 'ibrd' from a whole '_'-separated token of the name (case ignored); else NULL."""
    name = F.col(file_name) if isinstance(file_name, str) else file_name
    tokens = F.split(F.lower(name), "_")
    return (
        F.when(F.array_contains(tokens, "ida"), F.lit("ida"))
        .when(F.array_contains(tokens, "ibrd"), F.lit("ibrd"))
    )


def route_files(incoming: DataFrame) -> DataFrame:
    """Add feed, snapshot_date and object_key (NULL for files that cannot be routed)."""
    routed = incoming.withColumn("feed", file_feed()).withColumn(
        "snapshot_date", F.try_to_date(file_date_text(), DATE_PATTERN)
    )
    ok = F.col("feed").isNotNull() & F.col("snapshot_date").isNotNull()
    return routed.select(
        "*",
        F.when(ok, F.concat_ws("/", F.lit("loan-snapshots"), "feed",
                               F.date_format("snapshot_date", "yyyy-MM-dd"), "file_name"))
        .alias("object_key"),
    ).withColumn("feed", F.when(ok, F.col("feed"))).withColumn(
        "snapshot_date", F.when(ok, F.col("snapshot_date"))
    )


def loan_envelope(content: str | Column, snapshot_date: str | Column, upload_date: Column) -> Column:
    """{"snapshot_date", "uploaded_at", "loans": <the file's array>} as JSON text."""
    c = F.col(content) if isinstance(content, str) else content
    d = F.col(snapshot_date) if isinstance(snapshot_date, str) else snapshot_date
    return F.to_json(F.struct(
        F.date_format(d, "yyyy-MM-dd").alias("snapshot_date"),
        F.date_format(upload_date, "yyyy-MM-dd").alias("uploaded_at"),
        parsed(c).alias("loans"),
    ))


def fx_object_key(fetched_at: str | Column) -> Column:
    """fx-rates/<yyyy-MM-dd>/fx_rates_<yyyy-MM-dd>_<HHmmss>.json for a fetch time."""
    t = F.col(fetched_at) if isinstance(fetched_at, str) else fetched_at
    day = F.date_format(t, "yyyy-MM-dd")
    return F.concat(F.lit("fx-rates/"), day, F.lit("/fx_rates_"), day, F.lit("_"),
                    F.date_format(t, "HHmmss"), F.lit(".json"))


def fx_envelope(payload: Column, fetched_at: str | Column) -> Column:
    """{"uploaded_at": 'yyyy-MM-dd HH:mm:ss', "data": <payload>} as JSON text."""
    t = F.col(fetched_at) if isinstance(fetched_at, str) else fetched_at
    return F.to_json(F.struct(
        F.date_format(t, "yyyy-MM-dd HH:mm:ss").alias("uploaded_at"), payload.alias("data")
    ))


def _write_new_objects(root: str):
    def write(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        from pyarrow import fs as pafs

        if "://" in root:
            filesystem, base = pafs.FileSystem.from_uri(root)
        else:
            local = root[len("file:"):] if root.startswith("file:") else root
            filesystem, base = pafs.LocalFileSystem(), "/" + local.lstrip("/")
        for batch in batches:
            written = []
            for key, text in zip(batch["object_key"], batch["jsontext"]):
                path = f"{base.rstrip('/')}/{key}"
                if filesystem.get_file_info(path).type != pafs.FileType.NotFound:
                    written.append(False)
                    continue
                filesystem.create_dir(path.rsplit("/", 1)[0], recursive=True)
                # Write under a temporary name and rename, so a task lost mid-write
                # never leaves a partial file under the key (its retry writes it again).
                partial = f"{path}.partial-{uuid.uuid4().hex}"
                with filesystem.open_output_stream(partial) as out:
                    out.write(text.encode("utf-8"))
                filesystem.move(partial, path)
                written.append(True)
            yield pd.DataFrame({"object_key": batch["object_key"], "written": written})

    return write


def write_objects(docs: DataFrame, root: str) -> DataFrame:
    """Write each (object_key, jsontext) row as one file under root, skipping existing keys.

    Runs in the executors (Arrow batches), one file per document, so nothing
    passes through the driver.  A retried task skips the keys its earlier
    attempt completed.  Returns (object_key, written).
    """
    return docs.select("object_key", "jsontext").mapInPandas(
        _write_new_objects(root), "object_key string, written boolean"
    )
