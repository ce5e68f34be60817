from richlens.cli import main

main()
