"""Entry point for ``python -m dockclock``."""

import sys

from dockclock.cli import main

sys.exit(main())
