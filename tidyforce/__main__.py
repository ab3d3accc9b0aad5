"""Entry point for ``python -m tidyforce`` and ``spark-submit``."""

from tidyforce.cli import main

if __name__ == "__main__":
    main()
