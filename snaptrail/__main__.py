"""``python -m snaptrail``: see :mod:`snaptrail.cli`."""

import sys

from snaptrail.cli import main

sys.exit(main())
