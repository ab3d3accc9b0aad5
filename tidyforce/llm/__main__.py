"""Command-line entry point for the corpus queries: ``python -m tidyforce.llm --help``."""

from tidyforce.cli import main
from tidyforce.llm import queries

COMMANDS = (
    queries.page_main_texts,
    queries.archived_pages,
    queries.quality_verdicts,
    queries.toxicity_scores,
    queries.secret_spans,
    queries.document_fingerprints,
    queries.near_copy_components,
    queries.language_model_scores,
    queries.mixed_sources,
    queries.packed_pieces,
)

if __name__ == "__main__":
    main(queries={query.__name__: query for query in COMMANDS})
