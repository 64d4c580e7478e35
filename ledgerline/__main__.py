"""CLI entry point: `python -m ledgerline`."""

from ledgerline.cli import main

if __name__ == "__main__":
    main()
