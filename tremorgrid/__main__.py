import sys

from tremorgrid.cli import main

sys.exit(main())
