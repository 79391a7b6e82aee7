import sys

from fitsync.cli import main

sys.exit(main())
