"""Entry point for ``python -m sirenlake`` and ``spark-submit``."""

from sirenlake.cli import main

if __name__ == "__main__":
    main()
