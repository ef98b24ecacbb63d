"""``python -m tessera``: see ``tessera.cli``."""

import sys

from tessera.cli import main

sys.exit(main())
