import sys

from orderhouse.cli import main

sys.exit(main())
