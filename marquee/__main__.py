"""Run with ``python -m marquee``, or pass this file to ``spark-submit``."""

from marquee.cli import main

if __name__ == "__main__":
    main()
