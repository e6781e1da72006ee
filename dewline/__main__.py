"""Entry point for ``python -m dewline`` and for spark-submit."""

from dewline.cli import main

if __name__ == "__main__":
    main()
