"""Entry point for ``python -m hirelens`` and for ``spark-submit``."""

from hirelens.cli import main

if __name__ == "__main__":
    main()
