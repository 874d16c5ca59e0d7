"""CLI entry point, for ``python -m jobsieve`` or as the script passed to spark-submit."""

import sys

from jobsieve.cli import main

sys.exit(main())
