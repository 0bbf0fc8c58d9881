from slotlens.cli import main

raise SystemExit(main())
