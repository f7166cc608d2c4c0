"""Table readers, dump parsers with quarantine, sinks and shared storage."""

from quarry.sources.dumps import (
    Ingested,
    ingest_articles,
    ingest_postings,
    parse_article_lines,
    parse_posting_lines,
)
from quarry.sources.sinks import count_lines, read_lines, write_counts_text
from quarry.sources.storage import ensure_checkpoint_dir, run_folder, shared_root
from quarry.sources.tables import (
    Vocabulary,
    read_table,
    read_text_lines,
    read_vocabulary,
    table_path,
)

__all__ = [
    "Ingested", "Vocabulary", "count_lines", "ensure_checkpoint_dir", "ingest_articles",
    "ingest_postings", "parse_article_lines", "parse_posting_lines", "read_lines",
    "read_table", "read_text_lines", "read_vocabulary", "run_folder", "shared_root",
    "table_path",
    "write_counts_text",
]
