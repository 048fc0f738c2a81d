"""Entry point for `python -m eventloom` and spark-submit."""

import sys

from eventloom.cli import main

sys.exit(main())
