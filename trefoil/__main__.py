"""Command-line entry point. Run `python -m trefoil --help` for usage."""

import sys

from trefoil.cli import main

sys.exit(main())
