"""One nightly load: the CSV exports of all nine datasets into the raw tables."""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import SparkSession
from pyspark.sql import functions as F

from storewise.sources.csv_exports import read_tenant_exports
from storewise.sources.raw import RAW_COLUMNS
from storewise.sources.tenants import replace_tables

# The payment exporter puts a backslash before quotes and backslashes; the others double a quote.
ESCAPES = {"raw_order_payments": "\\"}
# Only reviews hold text with line breaks.  Files of the others can be split among tasks.
MULTILINE = {"raw_order_reviews"}


def load_exports(
    spark: SparkSession, exports_root: str, tenants: Sequence[str], raw_dir: str,
    loaded_at: dt.datetime | None = None, run: str | None = None,
) -> None:
    """Replace the given tenants' rows in all raw tables below ``raw_dir``, or in none.

    Reads ``<exports_root>/<dataset>/<tenant>/*.csv`` and stamps each row with the load's time
    (UTC now by default), its day number and the file it came from.  All tables switch to the
    new rows at one moment, so a malformed file or a stop leaves the old rows of every dataset in
    place.  Name the ``run`` to finish a stopped load later, with the same ``loaded_at``.  A tenant
    whose files hold no record ends up empty.
    """
    at = loaded_at or dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
    tables = {
        f"{name}.parquet": read_tenant_exports(
            spark, f"{exports_root.rstrip('/')}/{name}", tenants, columns,
            multiline=name in MULTILINE, escape=ESCAPES.get(name, '"'),
        ).withColumns({
            "_loaded_at": F.lit(at.isoformat(sep=" ")).cast("timestamp_ntz"),
            "_batch_id": F.lit((at.date() - dt.date(1970, 1, 1)).days).cast("bigint"),
        })
        for name, columns in RAW_COLUMNS.items()
    }
    replace_tables(spark, raw_dir, tables, tenants, run)
