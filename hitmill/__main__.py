"""Entry point for ``python -m hitmill``. This file can also be passed to ``spark-submit``."""

from hitmill.cli import main

if __name__ == "__main__":
    main()
