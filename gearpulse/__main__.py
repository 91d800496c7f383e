"""Command-line entry point: ``python -m gearpulse --help``."""

from gearpulse.cli import main

if __name__ == "__main__":
    main()
