from salesift.cli import main

raise SystemExit(main())
