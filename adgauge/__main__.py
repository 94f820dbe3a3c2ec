"""Run as `python -m adgauge`, or pass this file to `spark-submit`."""

from adgauge.cli import main

if __name__ == "__main__":
    main()
