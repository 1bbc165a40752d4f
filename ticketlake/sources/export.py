"""Raw-data extracts written as CSV files with a header row."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

log = logging.getLogger(__name__)


# Rows that one extract file holds at most: a spreadsheet takes 1,048,576 with its header.
ROWS_PER_FILE = 1_000_000


def export_filtered(extract: DataFrame, path: str, by=("client", "year_cloture"), rows_per_file: int = ROWS_PER_FILE) -> DataFrame:
    """Write one extract per (client, year) under ``path``; returns the rows written.

    Files keep all columns (the folder names are copies) and have a header row,
    no index column, texts as they are and quotes doubled, as spreadsheets read
    them.  An extract of more than ``rows_per_file`` rows is written by several
    tasks, one file each.  An empty selection writes nothing and is reported.
    """
    if extract.isEmpty():
        log.warning("export of %s skipped: the selection is empty", path)
        return extract
    folders = {f"export_{c}": F.col(c) for c in by}
    files = extract.groupBy(*(F.col(c).alias(f"of_{c}") for c in by)).agg(F.ceil(F.count("*") / rows_per_file).alias("files"))
    same = [F.col(c).eqNullSafe(F.col(f"of_{c}")) for c in by]
    share = F.pmod(F.xxhash64(*extract.columns), "files")
    dealt = extract.join(files, same).withColumn("share", share).repartition(*by, "share").select(*extract.columns)
    (
        dealt.withColumns(folders)
        .write.partitionBy(*folders)
        .option("header", True)
        .option("escape", '"')
        .option("ignoreLeadingWhiteSpace", False)
        .option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    return extract
