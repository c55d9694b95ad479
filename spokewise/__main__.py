import sys

from spokewise.cli import main

sys.exit(main())
