"""Entry point for running the CLI with spark-submit."""

from hangarcast.cli import main

if __name__ == "__main__":
    main()
