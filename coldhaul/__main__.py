"""Entry point for `spark-submit` and `python -m coldhaul`."""

import sys

from coldhaul.cli import main

sys.exit(main())
