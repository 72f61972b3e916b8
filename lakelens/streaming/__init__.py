"""Structured Streaming jobs: feed fetches, REST documents and candy counts
processed as they arrive, with checkpointed progress."""


def batch_limit(files_per_batch: int | None) -> dict[str, str]:
    """File-source options for the micro-batch size: every available file by
    default, or at most ``files_per_batch`` new files per micro-batch."""
    return {} if files_per_batch is None else {"maxFilesPerTrigger": str(files_per_batch)}
