import sys

from windlake.cli import main

sys.exit(main())
