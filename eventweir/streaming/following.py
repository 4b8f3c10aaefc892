"""Stream from an append-only dataset, such as the lake, while its folders are being compacted."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from eventweir.sinks.folders import MERGED, AppendFolder
from eventweir.sources.files import stream_parquet
from eventweir.streaming.lifecycle import Checkpoint


def stream_dataset(
    dataset: AppendFolder, checkpoint: Checkpoint, files_per_batch: int | None = None
) -> DataFrame:
    """Stream each row of the Parquet ``dataset`` exactly once to the query using ``checkpoint``.

    The stream reads the folders that were active when it first started, then each new load. Later
    compaction output only duplicates those, so loads must not expire before the stream reads them.
    """
    folder_depth = 2 if dataset.partition_by else 1

    def get_initial_snapshot() -> dict[str, list[str]]:
        active_folders = [part.folder for part in dataset.manifests.latest().parts]
        obsolete_folders = (
            path.removeprefix(f"{dataset.path}/") for path in dataset.obsolete_folders()
        )
        return {
            "merged": [name for name in active_folders if MERGED in name],
            "merged_away": [
                name for name in obsolete_folders if name not in active_folders
            ],
        }

    snapshot = checkpoint.remembered(
        dataset.spark, "followed-folders", get_initial_snapshot
    )
    folder = F.regexp_extract(
        "_metadata.file_path", rf"((?:[^/]+/){{{folder_depth}}})[^/]+\z", 1
    )

    def is_in_folders(names: list[str]) -> Column:
        return folder.isin([f"{name}/" for name in names])

    should_read = F.when(
        folder.contains(MERGED), is_in_folders(snapshot["merged"])
    ).otherwise(~is_in_folders(snapshot["merged_away"]))
    stream_df = stream_parquet(
        dataset.spark, dataset.path, dataset.schema, files_per_batch
    )
    return stream_df.filter(should_read).drop(*filter(None, [dataset.partition_by]))
