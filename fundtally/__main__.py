from fundtally.cli import main

raise SystemExit(main())
