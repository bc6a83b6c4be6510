"""Entry point for ``python -m sparrowmill``. This file can also be passed to ``spark-submit``."""

from sparrowmill.cli import main

if __name__ == "__main__":
    main()
