"""Entry point for ``python -m scorecellar`` and ``spark-submit``."""

from scorecellar.cli import main

if __name__ == "__main__":
    main()
