import sys

from asknown.cli import main

sys.exit(main())
