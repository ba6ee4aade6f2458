import sys

from orderlens.cli import main

sys.exit(main())
