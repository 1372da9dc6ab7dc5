"""Run a job with ``python -m placevault``, or pass this file to ``spark-submit``."""

from placevault.cli.main import main

if __name__ == "__main__":
    main()
