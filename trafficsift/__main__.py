import sys

from trafficsift.cli import main

sys.exit(main())
