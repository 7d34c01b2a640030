import sys

from troylake.cli import main

sys.exit(main())
