"""Command-line interface for the corpus queries: `python -m matchform.llm query --help`."""

from matchform import cli
from matchform.llm import queries

if __name__ == "__main__":
    cli.main(folder_jobs={}, query_modules=[queries])
