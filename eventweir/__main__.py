"""Entry point for ``python -m eventweir``; this file can also be passed to ``spark-submit``."""

import sys

from eventweir.cli import main

sys.exit(main())
