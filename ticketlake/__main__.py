"""CLI entry point for `python -m ticketlake` and `spark-submit`."""

from ticketlake.cli import main

if __name__ == "__main__":
    main()
