"""CLI entry point for ``python -m fairtouch`` and ``spark-submit``."""

from fairtouch.cli import main

main()
