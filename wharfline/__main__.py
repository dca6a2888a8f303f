"""Entry point for ``python -m wharfline`` and for ``spark-submit``."""

from wharfline.cli import main

if __name__ == "__main__":
    main()
