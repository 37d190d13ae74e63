"""Export a feed as CSV to a fixed folder."""

import uuid

from pyspark.sql import DataFrame

from ledgerline.sources.csv_format import CsvLayout, write_csv
from ledgerline.sources.files import Folder


def export_feed(events: DataFrame, layout: CsvLayout, out_dir: str) -> str:
    """Overwrite `<out_dir>/<feed>_export` with `events` and return that path.

    Files are written to a staging folder and moved into place when complete, so readers never see
    a mixed or partial export. The previous export is archived in `<out_dir>/_earlier_exports`; the
    export folder is briefly missing between the two moves.
    """
    root = Folder(events.sparkSession, out_dir)
    export_name = f"{layout.feed.name}_export"
    unique_name = f"{export_name}-{uuid.uuid4().hex[:12]}"
    write_csv(events, layout, f"{root.uri}/_unfinished-{unique_name}")
    if root.exists(export_name):
        root.make("_earlier_exports")
        root.move(export_name, f"_earlier_exports/{unique_name}")
    root.move(f"_unfinished-{unique_name}", export_name)
    return f"{root.uri}/{export_name}"
