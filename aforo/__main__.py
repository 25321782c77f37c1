import sys

from aforo.cli import main

sys.exit(main())
