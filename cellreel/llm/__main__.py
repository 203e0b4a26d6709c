"""``python -m cellreel.llm NAME --data FOLDER --output FOLDER`` runs one corpus query."""

from cellreel.llm.cli import run_command
from cellreel.llm.queries import QUERIES

if __name__ == "__main__":
    run_command(QUERIES)
