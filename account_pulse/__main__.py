"""CLI entry point for ``python -m account_pulse`` and ``spark-submit``."""

from account_pulse.cli import main

if __name__ == "__main__":
    raise SystemExit(main())
