"""Entry point for ``python -m siltline`` and ``spark-submit``."""

from siltline.cli import main

if __name__ == "__main__":
    main()
