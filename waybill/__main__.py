"""Entry point for ``python -m waybill`` and ``spark-submit``."""

from waybill.cli import main

if __name__ == "__main__":
    main()
