"""``python -m loglift <job> --feed-root ...``: the loading jobs' command line (see ``loglift.cli``)."""

import sys

from loglift.cli import main

sys.exit(main())
