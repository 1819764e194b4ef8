"""Entry point for `python -m soletra` and for `spark-submit`."""

import sys

from soletra.cli import main

sys.exit(main())
