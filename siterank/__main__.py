"""CLI entry point. Run with ``python -m siterank`` or pass this file to spark-submit."""

from siterank.cli import main

if __name__ == "__main__":
    main()
